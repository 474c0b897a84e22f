SELECT log_partition, log_offset, channel, alarm AS outkey FROM keyed WHERE kind = 'EPICSSource'
