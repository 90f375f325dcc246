-- A histogram per group. The enclosing statement defines observations (grp, x, per_unit), in which x counts
-- per_unit-ths of a unit, and settings (bins).
WITH known AS (
    SELECT * FROM observations WHERE x IS NOT NULL
), ranges AS (
    SELECT grp, per_unit, (SELECT bins FROM settings) AS bins,
           if(min(x) = max(x), min(x) - per_unit / 2, min(x)) AS lowest,
           if(min(x) = max(x), per_unit, max(x) - min(x)) AS width
    FROM known
    GROUP BY grp, per_unit
), slots AS (
    SELECT *, unnest(generate_series(1, bins))::INT AS bin FROM ranges
)
SELECT s.grp,
       bin,
       (lowest * bins + width * (bin - 1)) / (bins * s.per_unit) AS low,
       (lowest * bins + width * bin) / (bins * s.per_unit) AS high,
       count(*) FILTER (
           (x::DECIMAL(30, 8) - lowest::DECIMAL(30, 8)) * bins >= width::DECIMAL(30, 8) * (bin - 1)
           AND ((x::DECIMAL(30, 8) - lowest::DECIMAL(30, 8)) * bins < width::DECIMAL(30, 8) * bin OR bin = bins)
       ) AS total
FROM slots s
JOIN known k ON k.grp IS NOT DISTINCT FROM s.grp
GROUP BY ALL
