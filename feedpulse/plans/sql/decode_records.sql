-- decode_records: DuckDB statement of the job's result over the stored tables, registered as views.
with d as (select distinct on (partition, "offset") * from post_messages),
v as (select * exclude (value), case when coalesce(json_valid(value), false) then value else '[]' end as value from d),
o as (select *, json_type(value) = 'OBJECT' as is_obj from v),
r as (
  select *, case when not is_obj then null
                 when json_type(value, '$.timestamp_ms') in ('UBIGINT', 'BIGINT')
                   then try_cast(json_extract_string(value, '$.timestamp_ms') as bigint)
                 when json_type(value, '$.timestamp_ms') = 'VARCHAR'
                      and regexp_full_match(json_extract_string(value, '$.timestamp_ms'), '[0-9]+')
                   then try_cast(json_extract_string(value, '$.timestamp_ms') as bigint) end as event_ms,
            is_obj and json_type(value, '$.user') = 'OBJECT' and json_type(value, '$.user.lang') is not null as has_lang
  from o
)
select partition, "offset",
       case when not is_obj then 'bad_json' when event_ms is null then 'bad_time' else 'ok' end as status,
       event_ms,
       case when is_obj and json_type(value, '$.id') in ('UBIGINT', 'BIGINT') then json_extract(value, '$.id')::bigint end
         as post_id,
       case when is_obj then json_type(value, '$.text') is not null end as has_text,
       case when is_obj then has_lang end as has_lang,
       case when has_lang then case json_type(value, '$.user.lang')
              when 'VARCHAR' then json_extract_string(value, '$.user.lang') when 'NULL' then 'null'
              when 'OBJECT' then '' when 'ARRAY' then '' else json_extract(value, '$.user.lang')::varchar end end
         as user_lang,
       case when is_obj and json_type(value, '$.user') = 'OBJECT' and json_type(value, '$.user.id') in ('UBIGINT', 'BIGINT')
            then json_extract(value, '$.user.id')::bigint end as user_id
from r
