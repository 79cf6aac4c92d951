SELECT DISTINCT *, received_at > published_at + INTERVAL 7 DAY AS late FROM emission_revisions
