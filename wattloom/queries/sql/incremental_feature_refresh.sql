-- The training table rebuilt from corrected readings, with the size limits of the first build.
WITH limits AS MATERIALIZED {{training_size_limits}},
winners AS {{stream_upsert_updates}},
corrected AS MATERIALIZED (
    SELECT * FROM readings ANTI JOIN winners USING (building_id, meter, ts)
    UNION ALL
    SELECT building_id, meter, ts, meter_reading FROM winners
), filled_rows AS (
    WITH readings AS (SELECT * FROM corrected)
    SELECT * FROM {{repaired_rows}}
)
SELECT * FROM {{derived_features}}
