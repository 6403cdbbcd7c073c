-- The readings without their copies.
SELECT DISTINCT building_id, meter, ts, meter_reading FROM readings
