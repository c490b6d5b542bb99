SELECT poll_id, pos, bad_fields FROM (${feed_elements}) WHERE bad_fields <> ''
