"""What the deduplicating queries return, stated a second time in plain DuckDB SQL.

The statements use the words themselves where the operators use hashes and signatures, so each is
an independent check of its query. They read a view `documents` with unique ids.
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
with lines as (
    select doc_id, md5(text) as text_key, unnest(parts) as line,
        generate_subscripts(parts, 1) as line_no
    from (select *, string_split(text, chr(10)) as parts from documents)
),
parsed as (
    select doc_id, text_key, line_no,
        regexp_extract_all(line, '[^\x20\x09-\x0D]+') as tokens,
        [if(regexp_full_match(t, '[!-~]*[0-9@/][!-~]*'), '<*>', t) for t in tokens] as starred
    from lines
    where regexp_matches(line, '[^\x20\x09-\x0D]')
),
masked as (
    select *, if(regexp_matches(array_to_string(starred, ' '), '\pL'), starred, tokens) as shape
    from parsed
),
shapes as (
    select shape, row_number() over (order by shape) as shape_no,
        len(shape) || ' ' || array_to_string(shape[1:2], ' ') as leaf,
        greatest((70 * len(shape) + 99) // 100, 4) as constants
    from (select distinct shape from masked)
),
cells as (
    select *, count(*) over (partition by leaf, place, token) as support
    from (
        select * exclude (shape), unnest(shape) as token, generate_subscripts(shape, 1) as place
        from shapes
    )
),
levels as (
    select shape_no, support as least_support
    from cells
    where support > 1
    qualify row_number() over (partition by shape_no order by support desc) = constants
),
generalised as (
    select shape_no, list(if(support >= least_support, token, '') order by place) as template
    from cells join levels using (shape_no)
    group by shape_no
),
doomed as (
    select doc_id, line_no, true as goes
    from masked join shapes using (shape) left join generalised using (shape_no)
    qualify count(distinct text_key) over (partition by leaf, coalesce(template, shape)) >= 5
),
cleaned as (
    select doc_id, count(goes) as lines_removed,
        coalesce(string_agg(line, chr(10) order by line_no) filter (goes is null), '') as text
    from lines left join doomed using (doc_id, line_no)
    group by doc_id
)
select doc_id, cleaned.text, coalesce(lines_removed, 0) as lines_removed
from documents left join cleaned using (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
with recursive lowered as (
    select doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
),
words as (
    select doc_id, len(parts) as total, unnest(parts) as word, generate_subscripts(parts, 1) as n
    from (select doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as parts from lowered)
),
shingles as (
    select distinct doc_id,
        concat_ws(' ', word, lead(word) over w, lead(word, 2) over w, lead(word, 3) over w)
            as shingle
    from words
    window w as (partition by doc_id order by n)
    qualify row_number() over w <= greatest(total - 3, 1)
),
sizes as (select doc_id, count(*) as n_shingles from shingles group by doc_id),
sized as (select * from shingles join sizes using (doc_id)),
links as (
    select a.doc_id, b.doc_id as other_id
    from sized a join sized b using (shingle)
    group by a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    having 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reachable (doc_id, other_id) as (
    select doc_id, doc_id from documents
    union
    select reachable.doc_id, links.other_id
    from reachable join links on links.doc_id = reachable.other_id
)
select doc_id, coalesce(any_value(n_shingles), 0) as n_shingles, min(other_id) as component_id,
    min(other_id) = doc_id as kept
from reachable left join sizes using (doc_id)
group by doc_id
"""
