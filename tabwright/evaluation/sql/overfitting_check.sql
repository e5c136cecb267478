-- uses: class_log, value_log
with folds as (
    select 'classification' as task_type, model_name, avg((actual = predicted)::int) as score
    from class_log group by model_name, fold
    union all
    select 'regression', model_name, if(min(actual) = max(actual), 0, 1 - avg(abs_error ** 2) / var_pop(actual))
    from value_log group by model_name, fold
), refits as (
    select 'classification' as task_type, model_name, avg((actual = refit_predicted)::int) as train_score
    from (select distinct * from class_predictions) group by model_name
    union all
    select 'regression', model_name,
        if(min(actual) = max(actual), 0, 1 - avg((actual - refit_predicted) ** 2) / var_pop(actual))
    from (select distinct * from value_predictions where isfinite(actual) and isfinite(refit_predicted))
    group by model_name
)
select task_type, model_name, cv_score, train_score, train_score - cv_score as gap,
    cv_score > if(task_type = 'regression', 0.99, 0.98) as too_high,
    too_high or coalesce(gap > 0.05, false) as is_suspicious,
    max(cv_score) over task - min(cv_score) over task as score_range, stddev_pop(cv_score) over task as score_std,
    score_range > 0.15 as models_disagree
from (select task_type, model_name, avg(score) as cv_score from folds group by all)
left join refits using (task_type, model_name)
window task as (partition by task_type)
