SELECT partition_id, msg_offset, msg_ts, customer, score, riskDate FROM readings
