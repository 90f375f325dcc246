WITH observations AS (
    SELECT cell AS grp, amount AS x, 1 AS per_unit FROM {topup_outcome_table} WHERE recharges > 0
), settings AS (
    SELECT 20 AS bins
)
SELECT grp AS cell, bin, low, high, total AS scores FROM {equal_width_bins}
