-- replayed_batches: DuckDB statement of the job's result over the stored tables, registered as views.
with c as (select distinct * from stream_commits),
b as (select query_id, run_id, batch_id from c group by all having count(committed_at) = 0),
mine as (select distinct c.query_id, c.run_id, c.batch_id, c.partition, c.start_offset, c.end_offset, c.planned_at
         from c join b using (query_id, run_id, batch_id)),
later as (
  select m.query_id, m.run_id, m.batch_id, m.partition,
         arg_min(l.run_id, (l.planned_at, l.run_id)) as later_run,
         arg_min(l.start_offset = m.start_offset and l.end_offset = m.end_offset, (l.planned_at, l.run_id)) as same_range
  from mine m join c l on l.query_id = m.query_id and l.batch_id = m.batch_id and l.partition = m.partition
       and l.planned_at > m.planned_at
  group by all
)
select m.query_id, m.run_id, m.batch_id, m.partition, later.later_run, later.same_range
from mine m left join later using (query_id, run_id, batch_id, partition)
