-- feed_notice_counts: DuckDB statement of the job's result over the stored tables, registered as views.
with f as (
  select received_at, case when coalesce(json_valid(payload), false) then payload else '[]' end as j from feed_lines
), n as (
  select date_trunc('minute', received_at) as minute_start,
         json_type(j) = 'OBJECT' and json_type(j, '$.text') is null as notice, j
  from f
)
select minute_start,
       count(*) filter (where notice and json_type(j, '$.delete') is not null) as deletes,
       count(*) filter (where notice and json_type(j, '$.limit') is not null) as limits,
       count(*) filter (where notice and json_type(j, '$.warning') is not null) as warnings,
       max(case when notice and json_type(j, '$.limit.track') in ('UBIGINT', 'BIGINT')
                then json_extract(j, '$.limit.track')::bigint end) as max_track
from n group by all
