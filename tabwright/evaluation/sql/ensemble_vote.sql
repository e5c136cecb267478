with log as (
    select distinct * from class_predictions
), soft as (
    select row_no, ['cancelled', 'delivered', 'returned'][i] as voted, avg(probabilities[i]) as confidence,
        count(*) as n
    from log, range(1, 4) classes (i)
    where len(probabilities) = 3 and len([p for p in probabilities if isfinite(p)]) = 3
    group by row_no, i
    having n >= 2
), hard as (
    select row_no, predicted as voted, count(*) / sum(count(*)) over (partition by row_no) as confidence,
        sum(count(*)) over (partition by row_no) as n
    from log
    where predicted is not null
    group by row_no, predicted
), options as (
    select 1 as choice, 'soft' as method, * from soft
    union all select 2, 'hard', * from hard
    union all select 3, 'none', row_no, null, null, 0 from log
)
select row_no, method, voted, confidence, n::int as n_voters
from options
qualify row_number() over (partition by row_no order by choice, round(confidence, 12) desc, voted) = 1
