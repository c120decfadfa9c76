-- Footprints with the finite number, quoted or not, at score.value of their predictions.
WITH spelled AS (
    SELECT *, CASE WHEN json_valid(predictions) THEN json_extract_string(predictions, '/score/value') END AS text
    FROM footprints
)
SELECT * EXCLUDE (text),
       CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(text AS DOUBLE))
            THEN TRY_CAST(text AS DOUBLE) END AS score
FROM spelled
