WITH observations AS (
    SELECT struct_pack(quality, measure) AS grp, x, 1 AS per_unit FROM {port_out_measures}
), settings AS (
    SELECT 20 AS bins
)
SELECT grp.quality, grp.measure, bin, low, high, total FROM {equal_width_bins}
