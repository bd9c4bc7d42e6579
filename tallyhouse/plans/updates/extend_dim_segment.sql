-- needs: dim_segment, follow_up_dim_segment
SELECT * FROM dim_segment UNION SELECT * FROM follow_up_dim_segment
