"""DuckDB reference SQL for the corpus query columns that do not depend on a model, hash or seed."""

SOURCE_TARGETS = r"""
with sized as (
    select doc_id, source, len(regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+')) as size from documents),
sources as (
    select source, sum(size)::bigint as source_size,
        (row_number() over (order by source nulls last) - 1) % 3 + 1 as weight
    from sized group by source),
levels as (
    select (sum(source_size) over () - 3 * (sum(source_size) over fuller - source_size))
        / (sum(weight) over () - (sum(weight) over fuller - weight)) as level
    from sources window fuller as (order by source_size / weight, source rows unbounded preceding))
select doc_id, size, source_size, least(3 * source_size, weight * (select max(level) from levels))::double as target
from sized join sources on sized.source is not distinct from sources.source"""

URL_RULE_MATCHES = """
with rules (domain, prefix) as (
    values ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')),
parts as (
    select page_id,
        translate(regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages)
select page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) as rule
from parts left join rules on (host = domain or ends_with(host, '.' || domain)) and starts_with(path, prefix)
group by all"""

ARCHIVED_PAYLOADS = """
select page_id, strlen(payload) as payload_bytes, sha256(payload) as payload_digest,
    if(payload_bytes >= 100 and page_id > original, 'revisit', 'response') as record_type,
    if(record_type = 'revisit', original, null) as refers_to
from (select page_id, ifnull(html, '') as payload, min(page_id) over (partition by payload) as original from pages)"""

LICENSE_PHRASE_MATCHES = r"""
with phrases (phrase, label) as (
    values ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc')),
texts as (
    select doc_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from documents),
runs as (
    select doc_id, place,
        string_agg(word, ' ') over (partition by doc_id order by place rows between current row and 3 following) as run
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) - 1 as place from texts)),
places as (select doc_id, place, label from runs join phrases on starts_with(run || ' ', phrase || ' '))
select doc_id, len(words) as n_words, count(place) as n_base, min(place) as first_word, max(place) as last_word,
    ifnull(string_agg(distinct label, ',' order by label), '') as base_labels
from texts left join places using (doc_id) group by all"""
