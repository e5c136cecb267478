-- uses: trial_scores
with used as (
    select *, record_no in (select record_no from trial_scores) as is_tried
    from meta_records
    qualify row_number() over (partition by dataset_id order by collected_at desc, record_no desc) = 1
        and len(meta_features) = 40 and len([x for x in meta_features if isfinite(x)]) = 40
), nearest as (
    select asked.dataset_id, tried.record_no, list_distance(asked.meta_features, tried.meta_features) as d
    from used asked join used tried using (task_type)
    where tried.is_tried and not asked.is_tried
    qualify row_number() over (partition by asked.dataset_id order by round(d, 9), tried.dataset_id) <= 10
), expected as (
    select dataset_id, model_name, sum(score / (1 + d)) / sum(1 / (1 + d)) as expected_score,
        count(*)::int as n_neighbours
    from nearest join trial_scores using (record_no)
    group by all
)
select dataset_id,
    (row_number() over (partition by dataset_id order by round(expected_score, 9) desc, model_name))::int as rank_no,
    model_name, expected_score, n_neighbours
from expected
qualify rank_no <= 3
