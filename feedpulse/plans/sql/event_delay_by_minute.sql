-- event_delay_by_minute: DuckDB statement of the job's result over the stored tables, registered as views.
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

, d as (select date_trunc('minute', msg_ts) as minute_start, epoch_us(msg_ts) // 1000 - event_ms as delay_ms from usable)
select minute_start, count(*) as records, max(delay_ms) as max_delay_ms,
       count(*) filter (where delay_ms > 60000) as over_60s, count(*) filter (where delay_ms < 0) as negative
from d group by all
