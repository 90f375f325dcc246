WITH migrants AS (
    SELECT period, tenure_days::DOUBLE AS tenure_days, topups.*, sales.*
    FROM {migration_departures} m,
    LATERAL (
        SELECT count(*)::DOUBLE AS recharges, coalesce(sum(amount), 0) AS amount
        FROM recharge r
        WHERE r.subscriber_id = m.subscriber_id AND ts BETWEEN end_date - INTERVAL 30 DAY AND end_date
    ) topups,
    LATERAL (
        SELECT count(*)::DOUBLE AS packages, coalesce(sum(price), 0) AS package_amount
        FROM package_sale p
        WHERE p.subscriber_id = m.subscriber_id AND ts BETWEEN end_date - INTERVAL 30 DAY AND end_date
    ) sales
), observations AS (
    SELECT struct_pack(period, measure) AS grp, x
    FROM migrants UNPIVOT INCLUDE NULLS (x FOR measure IN (tenure_days, recharges, amount, packages, package_amount))
)
SELECT grp.period, grp.measure, * EXCLUDE (grp) FROM {summary_statistics}
