SELECT partition_id, msg_offset, customerName, email, phone, birthDay FROM changes
