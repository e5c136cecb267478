-- uses: scored_columns, upload_pairs
with texts as (
    select *, 100 * top_count / n_present as top_pct from scored_columns where kind = 'string' and n_unique > 1
)
select 'important_column' as kind, (row_number() over (order by score desc, column_no))::int as place, column_name,
    null::varchar as detail, score as measure
from scored_columns qualify place <= 5
union all
select 'correlation', (row_number() over (order by abs(r) desc, no_a, no_b))::int as place, column_a, column_b, r
from upload_pairs where table_name = 'purchases' and abs(r) > 0.15 qualify place <= 5
union all
select 'uniform', (row_number() over (order by column_no))::int, column_name, null, spread_pct
from texts where spread_pct < 5
union all
select 'dominant', (row_number() over (order by column_no))::int, column_name, top_text, top_pct
from texts where spread_pct >= 5 and top_pct > 40
