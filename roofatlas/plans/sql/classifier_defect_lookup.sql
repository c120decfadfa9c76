WITH in_use AS (
    SELECT vision_classifier_id, count(*) AS n_annotations FROM annotation WHERE vision_classifier_id IS NOT NULL
    GROUP BY ALL
),
chosen AS (
    SELECT vision_classifier_id, min(id) AS id FROM auto_ingest_predict JOIN annotation_type ON id = annotation_type_id
    GROUP BY ALL
)
SELECT vision_classifier_id, id AS annotation_type_id, substr(name, 7) AS malady, data_key, n_annotations
FROM in_use
LEFT JOIN chosen USING (vision_classifier_id)
LEFT JOIN annotation_type USING (id)
LEFT JOIN defect_keys ON defect_keys.malady = substr(name, 7)
