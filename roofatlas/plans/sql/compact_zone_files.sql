WITH lines AS (
    SELECT file_name, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM (SELECT *, string_split_regex(file_text, '\r?\n') AS pieces FROM ($catalogued_files) WHERE gid IS NOT NULL)
),
split AS (
    SELECT *, string_split(line, ',') AS f, repeat('0', greatest(5 - length(f[2]), 0)) || f[2] AS zcta5ce10
    FROM lines
    WHERE line_no > 1
      AND regexp_full_match(line, '[0-9]+,[0-9]+,([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?(,[0-9]+){5}')
),
typed AS (
    SELECT file_name, line_no, left(zcta5ce10, 1) AS region, TRY_CAST(f[1] AS BIGINT) AS gid, zcta5ce10,
           TRY_CAST(f[3] AS DOUBLE) AS avg, TRY_CAST(f[4] AS BIGINT) AS score_1, TRY_CAST(f[5] AS BIGINT) AS score_2,
           TRY_CAST(f[6] AS BIGINT) AS score_3, TRY_CAST(f[7] AS BIGINT) AS score_4, TRY_CAST(f[8] AS BIGINT) AS score_5
    FROM split
)
SELECT * FROM typed WHERE COLUMNS('gid|score_') IS NOT NULL AND coalesce(isfinite(avg), true)
