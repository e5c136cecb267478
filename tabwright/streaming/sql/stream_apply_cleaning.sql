-- uses: upload_columns
with fitted as (
    select map(list(column_name), list([median, q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25)])) as of_column
    from upload_columns where table_name = 'subscribers'
), standards as (
    select column_name, lower(trimmed) as form, first(txt order by n desc, txt) as standard
    from upload_values where table_name = 'subscribers' group by all
), requests as (
    select distinct request_id, gender, plan_tier,
        [if(isfinite(x), x, null) for x in [age, income, monthly_fee]] as numbers,
        [lower(regexp_replace(t, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) for t in [gender, plan_tier]] as forms
    from scoring_requests
), filled as (
    select *, [of_column[name] for name in ['age', 'income', 'monthly_fee']] as fits,
        [least(greatest(coalesce(numbers[i], fits[i][1]), fits[i][2]), fits[i][3]) for i in [1, 2, 3]] as cleaned
    from requests, fitted
)
select request_id, cleaned[1] as age, cleaned[2] as income, (numbers[2] is null)::int as income_missing,
    cleaned[3] as monthly_fee, coalesce(genders.standard, gender, 'Missing') as gender,
    coalesce(tiers.standard, plan_tier, 'Missing') as plan_tier
from filled
left join standards genders on genders.column_name = 'gender' and genders.form = forms[1]
left join standards tiers on tiers.column_name = 'plan_tier' and tiers.form = forms[2]
