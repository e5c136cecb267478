-- uses: upload_columns
select *
from (select *, max(column_no) over (partition by table_name) = column_no as is_last from upload_columns)
qualify row_number() over (partition by table_name order by
    list_position(['target', 'label', 'y', 'class', 'outcome'], lower(column_name)) nulls last,
    (is_last and semantic_type in ('categorical', 'binary', 'numeric')) desc,
    if(semantic_type in ('categorical', 'binary'), [n_unique, column_no], null) nulls last,
    (semantic_type = 'numeric') desc,
    column_no desc) = 1
