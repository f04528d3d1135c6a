"""DataFrame -> DataFrame operators of the screening funnel and its reports."""
