-- feed_rate_per_minute: DuckDB statement of the job's result over the stored tables, registered as views.
with f as (
  select *, coalesce(json_valid(payload), false) as ok,
         case when coalesce(json_valid(payload), false) then payload else '[]' end as j
  from feed_lines
)
select conn_id, date_trunc('minute', received_at) as minute_start, count(*) as lines,
       count(*) filter (where json_type(j) = 'OBJECT' and json_type(j, '$.text') is not null) as kept,
       count(*) filter (where not ok) as bad,
       sum(octet_length(encode(payload))) as bytes, max(seq) as max_seq
from f group by all
