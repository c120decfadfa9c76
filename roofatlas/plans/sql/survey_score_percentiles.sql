SELECT footprint_id,
       survey_id,
       score,
       count(*) OVER (PARTITION BY survey_id) AS n_survey,
       (rank() OVER (PARTITION BY survey_id ORDER BY score) - 1 + count(*) OVER (PARTITION BY survey_id, score) / 2)
           / count(*) OVER (PARTITION BY survey_id) * 100 AS percentile
FROM ($scored_footprints)
WHERE survey_id IS NOT NULL AND score IS NOT NULL
