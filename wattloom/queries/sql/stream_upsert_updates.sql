-- The winning update of every corrected reading.
SELECT building_id, meter, ts, meter_reading, update_id, received_at
FROM reading_updates
QUALIFY row_number() OVER (PARTITION BY building_id, meter, ts
                           ORDER BY received_at DESC, update_id DESC) = 1
