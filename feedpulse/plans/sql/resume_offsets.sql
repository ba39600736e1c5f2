-- resume_offsets: DuckDB statement of the job's result over the stored tables, registered as views.
with c as (select distinct * from stream_commits),
q as (select query_id, partition, max(batch_id) filter (where committed_at is not null) as last_batch_id,
             min(start_offset) as first_offset from c group by all),
r as (select q.query_id, q.partition, q.last_batch_id,
             coalesce((select max(end_offset) from c where c.query_id = q.query_id and c.partition = q.partition
                       and c.committed_at is not null and c.batch_id = q.last_batch_id), q.first_offset) as resume_offset
      from q),
o as (select distinct partition, "offset" from post_messages)
select r.query_id, r.partition, r.last_batch_id, r.resume_offset,
       (select count(*) from o where o.partition = r.partition and o."offset" >= r.resume_offset) as pending
from r
