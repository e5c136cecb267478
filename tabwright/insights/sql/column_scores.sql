-- uses: scored_columns
select column_name, score from scored_columns
