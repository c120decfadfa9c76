SELECT footprint_id,
       score,
       CASE WHEN score < 0.6 THEN 1 WHEN score < 0.74 THEN 2 WHEN score < 0.83 THEN 3
            WHEN score < 0.94 THEN 4 WHEN score <= 1 THEN 5 END AS band,
       CASE WHEN score IS NULL THEN 'missing' WHEN score < 0 THEN 'below_zero'
            WHEN score > 1 THEN 'above_one' ELSE 'ok' END AS status
FROM ($scored_footprints)
