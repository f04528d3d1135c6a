"""Jobs: resumable batch runs of the screening funnel, end-to-end plans and incremental merges."""
