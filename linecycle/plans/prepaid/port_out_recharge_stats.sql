WITH observations AS (
    SELECT struct_pack(quality, port_destination, measure) AS grp, x FROM {port_out_measures}
)
SELECT grp.quality, grp.port_destination, grp.measure, * EXCLUDE (grp) FROM {summary_statistics}
