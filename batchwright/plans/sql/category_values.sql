-- One row per extract row and category; a blank has no spelling and folds to ''.
-- uses: extract_values
SELECT lookup, row_id, source_extracted_date, cleaned AS spelling,
       coalesce(upper(cleaned), '') AS name_key
FROM extract_values
JOIN (VALUES ('rar_status', 'job_offr_stat_typ'),
             ('relocation_policy', 'reloc_policy_typ'),
             ('disposition_reason', 'dispostn_reasn_typ'),
             ('source_reference_type', 'job_app_src_ref_typ'),
             ('source_referring_value', 'job_app_sub_src_ref_typ'),
             ('src_avenue_type', 'job_app_src_refrl_typ'),
             ('offer_decline_reason', 'job_offr_decln_reasn_typ')
     ) AS categories (column_name, lookup) USING (column_name)
