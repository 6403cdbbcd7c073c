-- Register records completed from a building's other records where those agree.
SELECT file_name, line_no, building_id,
       CASE WHEN count(DISTINCT site_id) OVER building = 1
            THEN max(site_id) OVER building ELSE site_id END AS site_id,
       CASE WHEN count(DISTINCT primary_use) OVER building = 1
            THEN max(primary_use) OVER building ELSE primary_use END AS primary_use,
       CASE WHEN count(DISTINCT square_feet) OVER building = 1
            THEN max(square_feet) OVER building ELSE square_feet END AS square_feet,
       CASE WHEN count(DISTINCT year_built) OVER building = 1
            THEN max(year_built) OVER building ELSE year_built END AS year_built,
       floor_count,
       list_where(['site_id', 'primary_use', 'square_feet', 'year_built'], [
           count(DISTINCT site_id) OVER building > 1,
           count(DISTINCT primary_use) OVER building > 1,
           count(DISTINCT square_feet) OVER building > 1,
           count(DISTINCT year_built) OVER building > 1]) AS conflicts
FROM {{ingest_building_files}}
WINDOW building AS (PARTITION BY building_id)
