-- uses: class_log
with classes as (
    select model_name, actual as label from class_log union select model_name, predicted from class_log
), grid as (
    select model_name, a.label as actual, b.label as predicted from classes a join classes b using (model_name)
)
select model_name, actual, predicted, count(row_no) as n_rows,
    count(row_no) / nullif(sum(count(row_no)) over (partition by model_name, actual), 0) as rate
from grid left join class_log using (model_name, actual, predicted)
group by model_name, actual, predicted
