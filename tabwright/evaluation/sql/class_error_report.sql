-- uses: class_log
with actuals as (
    select model_name, actual as class_name, count(*) as n_rows, count(*) filter (actual != predicted) as n_errors
    from class_log group by all
), classes as (
    select actuals.*, 100 * n_errors / n_rows as error_pct,
        coalesce((n_rows - n_errors) / n_predicted, 0) as class_precision, 1 - n_errors / n_rows as class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) as f1
    from actuals
    left join (select model_name, predicted as class_name, count(*) as n_predicted from class_log group by all)
        using (model_name, class_name)
)
select *, row_number() over (partition by model_name order by error_pct desc, class_name) = 1 as is_worst,
    1 - sum(n_errors) over own / sum(n_rows) over own as accuracy,
    sum(class_precision * n_rows) over own / sum(n_rows) over own as weighted_precision,
    sum(f1 * n_rows) over own / sum(n_rows) over own as weighted_f1
from classes
window own as (partition by model_name)
