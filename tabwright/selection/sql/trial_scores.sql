select record_no, task_type, entry.model_name as model_name, max(entry.score) as score
from (select record_no, task_type, unnest(model_scores) as entry from meta_records)
where entry.model_name is not null and isfinite(entry.score)
group by all
