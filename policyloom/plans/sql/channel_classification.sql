-- Each policy's channel and sub-channel.
SELECT DISTINCT policy_no, channel, sub_channel FROM {header_applications}
