WITH checked AS (
    SELECT property_id, malady, coalesce(max(area) > 0, false) AS found FROM ($resolved_readings) GROUP BY ALL
)
SELECT a.malady AS malady_a,
       b.malady AS malady_b,
       count(*) AS n_checked,
       count(*) FILTER (a.found) AS n_a,
       count(*) FILTER (b.found) AS n_b,
       count(*) FILTER (a.found AND b.found) AS n_both,
       n_both * n_checked / nullif(n_a * n_b, 0) AS lift
FROM checked a JOIN checked b ON a.property_id = b.property_id AND a.malady < b.malady
GROUP BY a.malady, b.malady
