-- Every request encoded with its meter's trained indicators.
WITH requested AS (
    SELECT *, ['site_id_' || coalesce(site_id::VARCHAR, 'nan'),
               'primary_use_' || coalesce(primary_use, 'nan'),
               'square_feet_profile_' || coalesce(square_feet_profile, 'nan')] AS own
    FROM {{scoring_features_as_trained}}
), trained AS (
    SELECT meter, list(indicator ORDER BY position) AS names FROM {{category_levels}} GROUP BY meter
)
SELECT row_id, meter,
       [list_contains(own, name)::INT FOR name IN coalesce(names, [])] AS indicators,
       list_where(['site_id', 'primary_use', 'square_feet_profile'],
                  [NOT list_contains(coalesce(names, []), name) FOR name IN own]) AS unseen_columns
FROM requested LEFT JOIN trained USING (meter)
