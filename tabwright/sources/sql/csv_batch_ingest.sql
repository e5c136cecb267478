with lines as (
    select distinct dataset_id, line_no,
        regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),)+') as is_valid,
        [if(field like '"%', replace(field[2:-2], '""', '"'), field)
            for field in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] as fields
    from dataset_lines
    where line_text != ''
), accepted as (
    select dataset_id, min(line_no) as header_line, arg_min(fields, line_no) as header
    from lines
    group by all
    having bool_and(is_valid) and max(len(fields)) <= len(header)
), cells as (
    select columns.dataset_id, column_no, column_name, line_no,
        if(fields[column_no] in ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'), null,
            fields[column_no]) as field
    from (select *, unnest(header) as column_name, generate_subscripts(header, 1) as column_no from accepted) columns
    left join lines on lines.dataset_id = columns.dataset_id and line_no > header_line
)
select dataset_id, column_no::int as column_no, column_name,
    case when bool_and(regexp_full_match(field, '[+-]?[0-9]+')) then 'integer'
        when bool_and(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) then 'double'
        when bool_and(lower(field) in ('true', 'false')) then 'boolean'
        else 'string' end as inferred_type,
    count(line_no) as n_rows, count(line_no) - count(field) as n_missing
from cells
group by dataset_id, column_no, column_name
