SELECT url_id, replace(url, '"', '') AS url, replace(category, '"', '') AS category, COALESCE(TRY_CAST(replace(category_score, '"', '') AS DOUBLE), 0.0) AS category_score, COALESCE(TRY_CAST(replace(avg_link_size, '"', '') AS DOUBLE), 0.0) AS avg_link_size, COALESCE(TRY_CAST(replace(common_link_ratio_1, '"', '') AS DOUBLE), 0.0) AS common_link_ratio_1, COALESCE(TRY_CAST(replace(common_link_ratio_2, '"', '') AS DOUBLE), 0.0) AS common_link_ratio_2, COALESCE(TRY_CAST(replace(common_link_ratio_3, '"', '') AS DOUBLE), 0.0) AS common_link_ratio_3, COALESCE(TRY_CAST(replace(common_link_ratio_4, '"', '') AS DOUBLE), 0.0) AS common_link_ratio_4, COALESCE(TRY_CAST(replace(compression_ratio, '"', '') AS DOUBLE), 0.0) AS compression_ratio, COALESCE(TRY_CAST(replace(embed_ratio, '"', '') AS DOUBLE), 0.0) AS embed_ratio, COALESCE(TRY_CAST(replace(frame_based, '"', '') AS DOUBLE), 0.0) AS frame_based, COALESCE(TRY_CAST(replace(frame_tag_ratio, '"', '') AS DOUBLE), 0.0) AS frame_tag_ratio, COALESCE(TRY_CAST(replace(has_domain_link, '"', '') AS DOUBLE), 0.0) AS has_domain_link, COALESCE(TRY_CAST(replace(html_ratio, '"', '') AS DOUBLE), 0.0) AS html_ratio, COALESCE(TRY_CAST(replace(image_ratio, '"', '') AS DOUBLE), 0.0) AS image_ratio, COALESCE(TRY_CAST(replace(is_news, '"', '') AS DOUBLE), 0.0) AS is_news, COALESCE(TRY_CAST(replace(link_word_score, '"', '') AS DOUBLE), 0.0) AS link_word_score, COALESCE(TRY_CAST(replace(non_markup_chars, '"', '') AS DOUBLE), 0.0) AS non_markup_chars, COALESCE(TRY_CAST(replace(number_of_links, '"', '') AS DOUBLE), 0.0) AS number_of_links, COALESCE(TRY_CAST(replace(url_word_count, '"', '') AS DOUBLE), 0.0) AS url_word_count, COALESCE(TRY_CAST(replace(spelling_error_ratio, '"', '') AS DOUBLE), 0.0) AS spelling_error_ratio, label FROM examples
