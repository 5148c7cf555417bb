-- However the rows arrive, the stream leaves the table that one rebuild would.
{{refine_history}}
