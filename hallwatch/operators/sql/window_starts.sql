-- One row for each of the two windows that hold event_time.
to_timestamp((floor(epoch(event_time) / 30) - unnest([0, 1])) * 30)
