-- Annotations with a known location and data key, and the finite number, quoted or not, under that key.
WITH spelled AS (
    SELECT annotation_id, vision_classifier_id, gtu_id, created_at, malady, property_id, latitude, longitude,
           CASE WHEN json_valid(data_points)
                THEN json_extract_string(data_points, '/' || replace(replace(data_key, '~', '~0'), '/', '~1')) END AS text
    FROM annotation JOIN gtu ON id = gtu_id JOIN ($classifier_defect_lookup) USING (vision_classifier_id)
    WHERE data_key IS NOT NULL
)
SELECT * EXCLUDE (text),
       CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(text AS DOUBLE))
            THEN TRY_CAST(text AS DOUBLE) END AS area
FROM spelled
