-- uses: upload_columns, upload_first_rows
with counters as (
    select table_name, max(n_rows) as n_rows, count(*)::int as n_cols, sum(missing_count)::bigint as missing_cells,
        max(n_rows - n_distinct) as duplicate_rows, count_if(n_unique = 1)::int as constant_cols,
        count_if(kind = 'string' and n_unique > 0.9 * n_rows)::int as near_unique_cols
    from upload_columns
    join (select table_name, count(*) as n_distinct from upload_first_rows group by all) using (table_name)
    group by all
)
select *, greatest(0, floor(100 - 30 * missing_cells / (n_rows * n_cols) - 20 * duplicate_rows / n_rows
    - 20 * constant_cols / n_cols - 5 * near_unique_cols))::int as quality_score
from counters
