-- The tables that are loaded from the extract, as the control table names them.
SELECT unnest([
    'JOB_APP', 'JOB_OFFR_STAT_TYP', 'RELOC_POLICY_TYP', 'DISPOSTN_REASN_TYP', 'JOB_APP_SRC_REF_TYP',
    'JOB_APP_SUB_SRC_REF_TYP', 'JOB_APP_SRC_REFRL_TYP', 'JOB_OFFR_DECLN_REASN_TYP'
]) AS target_tbl_name, 'JOB_APP_EXTRACT' AS src_tbl_name
