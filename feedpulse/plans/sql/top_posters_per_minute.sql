-- top_posters_per_minute: DuckDB statement of the job's result over the stored tables, registered as views.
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

, p as (
  select event_ms - event_ms % 60000 as minute_start_ms, json_extract(value, '$.user.id')::bigint as user_id
  from usable
  where json_type(value, '$.text') is not null and json_type(value, '$.user') = 'OBJECT'
    and json_type(value, '$.user.id') in ('UBIGINT', 'BIGINT')
), c as (select minute_start_ms, user_id, count(*) as posts from p group by all)
select * from (
  select minute_start_ms, row_number() over (partition by minute_start_ms order by posts desc, user_id)::int as rank,
         user_id, posts from c) where rank <= 5
