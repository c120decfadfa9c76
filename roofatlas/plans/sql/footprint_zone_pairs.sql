-- Every edge of a footprint against every edge of each zone whose box it reaches.
WITH shapes AS (
    SELECT false AS is_zone, footprint_id AS id, geom.type AS kind, geom.coordinates AS polygons FROM footprints
    UNION ALL
    SELECT true, gid, geom.type, geom.coordinates FROM zones
),
usable AS (
    SELECT *
    FROM shapes
    WHERE len(polygons) > 0
      AND len([p FOR p IN polygons IF coalesce(len(p), 0) = 0]) = 0
      AND len([r FOR r IN flatten(polygons) IF coalesce(len(r), 0) = 0]) = 0
      AND len([v FOR v IN flatten(flatten(polygons))
               IF (len(v) = 2 AND abs(v[1]) <= 180 AND abs(v[2]) <= 90) IS NOT TRUE]) = 0
      AND CASE WHEN kind = 'Point' THEN len(flatten(flatten(polygons))) = 1
               WHEN kind IN ('Polygon', 'MultiPolygon')
               THEN len([r FOR r IN flatten(polygons) IF len(r) < 4 OR r[1] != r[-1]]) = 0 END
),
rings AS (
    SELECT is_zone, id, polygon, unnest(rings) AS ring
    FROM (SELECT is_zone, id, generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings FROM usable)
),
edges AS MATERIALIZED (
    SELECT is_zone, id, polygon, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2, row_number() OVER () AS edge
    FROM (SELECT is_zone, id, polygon, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
),
boxes AS MATERIALIZED (
    SELECT is_zone, id, min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north FROM edges GROUP BY ALL
),
candidates AS MATERIALIZED (
    SELECT f.id AS footprint_id, z.id AS gid
    FROM (FROM boxes WHERE NOT is_zone) f
    JOIN (FROM boxes WHERE is_zone) z
      ON f.west <= z.east AND z.west <= f.east AND f.south <= z.north AND z.south <= f.north
),
compared AS MATERIALIZED (
    SELECT footprint_id, gid, f.edge AS f_edge, f.polygon AS f_polygon, z.edge AS z_edge, z.polygon AS z_polygon,
           sign((z.x2 - z.x1) * (f.y1 - z.y1) - (z.y2 - z.y1) * (f.x1 - z.x1)) AS f_start,
           sign((z.x2 - z.x1) * (f.y2 - z.y1) - (z.y2 - z.y1) * (f.x2 - z.x1)) AS f_end,
           sign((f.x2 - f.x1) * (z.y1 - f.y1) - (f.y2 - f.y1) * (z.x1 - f.x1)) AS z_start,
           sign((f.x2 - f.x1) * (z.y2 - f.y1) - (f.y2 - f.y1) * (z.x2 - f.x1)) AS z_end,
           least(f.x1, f.x2) <= greatest(z.x1, z.x2) AND least(z.x1, z.x2) <= greatest(f.x1, f.x2)
               AND least(f.y1, f.y2) <= greatest(z.y1, z.y2) AND least(z.y1, z.y2) <= greatest(f.y1, f.y2) AS close,
           (z.y1 > f.y1) != (z.y2 > f.y1) AND (f_start > 0) = (z.y2 > z.y1) AS z_on_ray,
           (f.y1 > z.y1) != (f.y2 > z.y1) AND (z_start > 0) = (f.y2 > f.y1) AS f_on_ray
    FROM candidates
    JOIN edges f ON NOT f.is_zone AND f.id = footprint_id
    JOIN edges z ON z.is_zone AND z.id = gid
),
pairs AS (
    SELECT footprint_id, gid FROM compared WHERE close AND f_start * f_end <= 0 AND z_start * z_end <= 0
    UNION
    SELECT footprint_id, gid FROM compared WHERE z_on_ray GROUP BY 1, 2, f_edge, z_polygon HAVING count(*) & 1 = 1
    UNION
    SELECT footprint_id, gid FROM compared WHERE f_on_ray GROUP BY 1, 2, z_edge, f_polygon HAVING count(*) & 1 = 1
)
SELECT footprint_id, gid, zcta5ce10, count(*) OVER (PARTITION BY footprint_id) AS n_zones
FROM pairs JOIN zones USING (gid)
