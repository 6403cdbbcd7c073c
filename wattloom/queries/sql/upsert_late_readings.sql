-- One current value per key after all updates.
SELECT building_id, meter, ts,
       CASE WHEN update_id IS NULL THEN largest ELSE meter_reading END AS meter_reading, update_id,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN copies > 0 THEN 'updated'
           ELSE 'inserted' END AS status
FROM (SELECT building_id, meter, ts, max(meter_reading) AS largest, count(*) AS copies
      FROM readings GROUP BY ALL)
FULL JOIN {{stream_upsert_updates}} USING (building_id, meter, ts)
