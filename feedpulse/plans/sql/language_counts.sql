-- language_counts: DuckDB statement of the job's result over the stored tables, registered as views.
with distinct_msgs as (
  select distinct on (partition, "offset") * from post_messages
), objs as (
  select *, json_type(value, '$.timestamp_ms') as ts_type, json_extract_string(value, '$.timestamp_ms') as ts_text
  from distinct_msgs where json_valid(value) and json_type(value) = 'OBJECT'
), recs as (
  select *, case when ts_type in ('UBIGINT', 'BIGINT') then try_cast(ts_text as bigint)
                 when ts_type = 'VARCHAR' and regexp_full_match(ts_text, '[0-9]+') then try_cast(ts_text as bigint)
            end as event_ms
  from objs
), usable as (select * from recs where event_ms is not null)

, langs as (
  select *, case json_type(value, '$.user.lang')
              when 'VARCHAR' then json_extract_string(value, '$.user.lang')
              when 'NULL' then 'null'
              when 'OBJECT' then '' when 'ARRAY' then ''
              else json_extract(value, '$.user.lang')::varchar end as lang
  from usable where json_type(value, '$.user') = 'OBJECT' and json_type(value, '$.user.lang') is not null
)
select count(*) as count, lang, event_ms - event_ms % 10000 as window_start_ms from langs group by all
