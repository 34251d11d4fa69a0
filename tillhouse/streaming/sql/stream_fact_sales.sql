FROM $feed_fact
