-- The verdict of each scored line's latest quality score.
SELECT subscriber_id, prediction AS quality
FROM model_score
WHERE model = 'quality'
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY pred_ymd DESC, score_id DESC) = 1
