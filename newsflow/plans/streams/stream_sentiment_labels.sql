SELECT msg_partition, msg_offset, uuid, published_at, source, polarity, label FROM ${labelled_messages}
