select task_type, (row_number() over (partition by task_type order by is_curated desc,
        if(is_curated, 0, n_downloads) desc nulls last, dataset_id))::int as place,
    dataset_id, dataset_name, if(is_curated, 'curated', 'popular') as origin, n_downloads
from (select *, curated_for is not distinct from task_type as is_curated
    from dataset_catalog, (values ('classification'), ('regression')) tasks (task_type))
where is_curated or (n_instances between 100 and 100000 and n_features between 3 and 500
    and (task_type = 'regression' or n_classes between 2 and 50))
qualify place <= 150
