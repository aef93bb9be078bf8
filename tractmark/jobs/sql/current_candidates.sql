FROM parsed_candidates_with_tracts SEMI JOIN current_responses USING (response_id)
