-- english_posts: DuckDB statement of the job's result over the stored tables, registered as views.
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

, en as (
  select *, epoch_us(msg_ts) // 1000 as arrival_ms from usable
  where json_type(value, '$.user') = 'OBJECT' and json_type(value, '$.user.lang') = 'VARCHAR'
    and json_extract_string(value, '$.user.lang') = 'en'
)

select partition, "offset", event_ms,
       case when json_type(value, '$.user.id') in ('UBIGINT', 'BIGINT') then json_extract(value, '$.user.id')::bigint end
         as user_id,
       value
from en
