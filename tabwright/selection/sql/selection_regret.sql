-- uses: trial_scores
with picks as (
    select task_type, model_name, coalesce(score, 0.5) as picked, round(best - picked, 6) as regret
    from (select record_no, task_type, max(score) as best from trial_scores group by all)
    join (select distinct task_type, model_name from trial_scores) using (task_type)
    left join trial_scores using (record_no, task_type, model_name)
)
select task_type, model_name, count(*) as n_records, avg(picked + if(regret <= 0.01, 0.1, 0)) as mean_reward,
    avg(regret) as mean_regret, max(regret) as max_regret, avg((regret < 0.02)::int) as near_optimal_rate
from picks
group by all
