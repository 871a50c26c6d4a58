WITH monthly AS (
    WITH cases AS (SELECT *, struct_pack(model_name, month_start) AS bucket FROM {{usable_scores}})
    SELECT bucket.model_name, bucket.month_start, n_scores, n_positives, auc FROM {{rank_sum_auc}}
), pooled AS (
    WITH cases AS (SELECT *, model_name AS bucket FROM {{usable_scores}})
    SELECT bucket AS model_name, auc AS pooled_auc FROM {{rank_sum_auc}}
)
SELECT monthly.*, avg(auc) OVER model AS mean_auc, stddev_pop(auc) OVER model AS sd_auc, pooled_auc
FROM monthly JOIN pooled USING (model_name)
WINDOW model AS (PARTITION BY model_name)
