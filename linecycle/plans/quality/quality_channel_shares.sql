WITH paths AS (
    SELECT period, prediction, [channel, subchannel, region, dealer_name] AS path, unnest([0, 1, 2, 3, 4]) AS depth
    FROM model_score
    LEFT JOIN dealer USING (dealer_key)
    WHERE model = 'quality'
), nodes AS (
    SELECT period, depth, path[:depth] AS prefix, count(*) AS scores, count(*) FILTER (prediction = 1) AS bad
    FROM paths
    GROUP BY ALL
)
SELECT n.period, n.depth,
       n.prefix[1] AS channel, n.prefix[2] AS subchannel, n.prefix[3] AS region, n.prefix[4] AS dealer_name,
       n.scores, n.bad,
       100 * n.bad / n.scores AS bad_pct,
       100 * n.scores / coalesce(up.scores, n.scores) AS pct_of_parent
FROM nodes n
LEFT JOIN nodes up
       ON up.period = n.period AND up.depth = n.depth - 1 AND up.prefix IS NOT DISTINCT FROM array_pop_back(n.prefix)
