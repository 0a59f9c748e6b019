SELECT message_id, reason, payload FROM ${classified_messages} WHERE reason IS NOT NULL
