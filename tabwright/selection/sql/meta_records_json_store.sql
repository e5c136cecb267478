with records as (
    select *, list_max([entry.score for entry in model_scores if isfinite(entry.score)]) as best,
        len(meta_features) = 40 and len([x for x in meta_features if isfinite(x)]) = 40 as has_vector
    from meta_records
)
select task_type, count(*) as n_records, count(distinct dataset_id) as n_datasets,
    count(*) filter (has_vector is not true) as n_bad_vectors, count(best) as n_scored, min(best) as min_best,
    avg(best) as mean_best, max(best) as max_best, count(best) >= 5 as enough_to_train
from records
group by task_type
