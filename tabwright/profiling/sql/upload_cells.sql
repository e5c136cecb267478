-- uses: upload_schemas
-- One row per cell of the four uploads. A missing or non-finite cell has neither text nor number.
with raw_cells as (
    select 'purchases' as table_name, * from (select row_no, columns(* exclude (row_no))::varchar from purchases)
        unpivot include nulls (raw for column_name in (columns(* exclude (row_no))))
    union all
    select 'subscribers', * from (select row_no, columns(* exclude (row_no))::varchar from subscribers)
        unpivot include nulls (raw for column_name in (columns(* exclude (row_no))))
    union all
    select 'dwellings', * from (select row_no, columns(* exclude (row_no))::varchar from dwellings)
        unpivot include nulls (raw for column_name in (columns(* exclude (row_no))))
    union all
    select 'assays', * from (select row_no, columns(* exclude (row_no))::varchar from assays)
        unpivot include nulls (raw for column_name in (columns(* exclude (row_no))))
)
select table_name, row_no, column_name, column_no, kind, is_number,
    if(is_number and isfinite(try_cast(raw as double)), try_cast(raw as double), null) as x,
    if(is_number and not isfinite(try_cast(raw as double)), null, raw) as txt,
    regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') as trimmed
from raw_cells join upload_schemas using (table_name, column_name)
