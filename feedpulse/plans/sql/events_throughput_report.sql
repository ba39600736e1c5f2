-- events_throughput_report: DuckDB statement of the job's result over the stored tables, registered as views.
with pos as (
  select event_id + 1 as pos, max(epoch_us(ts) // 1000) as t_ms, sum(coalesce(octet_length(encode(props)), 0)) as nbytes
  from events group by all
), blocks as (
  select (pos - 1) // 500 as block, count(*) as records, sum(nbytes) as bytes, max(pos) as last_pos,
         arg_max(t_ms, pos) as last_ms
  from pos group by all having count(*) = 500
), ordered as (
  select *, lag(last_ms) over (order by block) as prev_ms,
         sum(bytes) over (order by block rows between unbounded preceding and current row) as total_bytes
  from blocks
)
select 0 as partition, last_pos as seq, last_ms - prev_ms as elapsed_ms, records,
       case when last_ms - prev_ms <> 0 then records * 1000.0 / (last_ms - prev_ms) end as records_per_s,
       case when last_ms - prev_ms <> 0 then bytes / 1048576.0 * 1000.0 / (last_ms - prev_ms) end as mb_per_s,
       total_bytes / 1073741824.0 as total_gb
from ordered where prev_ms is not null
