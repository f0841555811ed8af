SELECT p.label, p.src_id, s.pub_year AS src_pub_year, s.title AS src_title, s.authors AS src_authors,
       p.dst_id, d.pub_year AS dst_pub_year, d.title AS dst_title, d.authors AS dst_authors
FROM pair_labels p JOIN papers s ON s.paper_id = p.src_id JOIN papers d ON d.paper_id = p.dst_id
