WITH observations AS (
    SELECT cell AS grp, probability AS x, 1 AS per_unit
    FROM model_score
    JOIN {topup_outcome_table} USING (score_id)
    WHERE probability BETWEEN 0 AND 100
), settings AS (
    SELECT 10 AS bins
)
SELECT grp AS cell, bin, low, high, total AS scores FROM {equal_width_bins}
