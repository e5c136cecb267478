with normalized as (
    select
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
)
select
    doc_id,
    max(doc_id) over copies as keep_id,
    count(*) over copies as group_size,
    doc_id = max(doc_id) over copies as kept,
    sha256(text) as text_sha256
from normalized
window copies as (partition by text)
